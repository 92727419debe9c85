"""Tests for assistant answer collection. The providers, responses and API key are fake."""

import io
import json
import sys
import urllib.error
import urllib.request

from pyspark import cloudpickle

from bistrolake.plans.assistants import assistant_answer_collection
from bistrolake.sources.assistants import (
    FALLBACK_RESPONSE,
    ask_assistants,
    chat_completions_client,
)
from tests.support import write_input_tables, make_df, collect_sorted

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def make_failing_client(num_failures: int, status_code: int):
    calls = []

    def client(prompt: str) -> str:
        calls.append(prompt)
        if len(calls) <= num_failures:
            raise urllib.error.HTTPError(
                "https://assistant.example", status_code, "failed", None, None
            )
        return f"Sobre {prompt}"

    return client


def test_retries_transient_errors_and_falls_back_on_persistent_errors():
    clients = {
        "busy": make_failing_client(2, 429),
        "down": make_failing_client(9, 503),
        "refusing": make_failing_client(1, 401),
    }
    questions = make_df(
        "provider string, prompt string",
        [(name, "cenas") for name in [*clients, "unknown"]],
    )
    answers = ask_assistants(questions, clients, pause=0)
    assert collect_sorted(
        answers, "provider", "response_text", "simulated", "attempts", "error IS NULL"
    ) == [
        ("busy", "Sobre cenas", False, 3, True),
        ("down", FALLBACK_RESPONSE, True, 3, False),
        ("refusing", FALLBACK_RESPONSE, True, 1, False),
        ("unknown", FALLBACK_RESPONSE, True, 0, False),
    ]


def test_calls_providers_only_for_missing_or_simulated_answers(spark, tmp_path):
    existing_answers = [
        (1, 1, "norte", "Precio", "menú", "Guardada", False, "Casa", []),
        (2, 1, "norte", "Local", "terraza", "[SIMULADA]", True, "Casa", None),
    ]
    clients = {"norte": make_failing_client(0, 0), "sur": make_failing_client(0, 0)}
    answers = assistant_answer_collection(
        spark,
        write_input_tables(tmp_path, assistant_answers=existing_answers),
        clients=clients,
    )
    assert collect_sorted(
        answers, "provider", "prompt", "response_text", "attempts"
    ) == [
        ("norte", "menú", "Guardada", 0),
        ("norte", "terraza", "Sobre terraza", 1),
        ("sur", "menú", "Sobre menú", 1),
        ("sur", "terraza", "Sobre terraza", 1),
    ]


def test_collects_answers_for_new_venue_and_reuses_logged_responses(spark, tmp_path):
    statuses = {
        "norte": [429, None, 200],
        "sur": [401, 200],
        "este": [500, 503, 408, 200],
    }
    logged_calls = [
        (provider, status, f"{provider} {status}")
        for provider, codes in statuses.items()
        for status in codes
    ]
    question = (
        1,
        5,
        "Casa",
        "$1 Alba",
        None,
        [*statuses, "norte", None],
        "Precio",
        "{town} o {town}",
        logged_calls,
    )
    clients = dict.fromkeys(["norte", "sur"], make_failing_client(0, 0))
    data_dir = write_input_tables(tmp_path, assistant_questions=[question])
    templates = {"terraza en {town}": "Local"}
    answers = assistant_answer_collection(
        spark, data_dir, clients=clients, templates=templates, concurrency=2
    )
    assert collect_sorted(answers, "prompt_category", "provider", "response_text") == [
        ("Local", "este", FALLBACK_RESPONSE),
        ("Local", "norte", "Sobre terraza en $1 Alba"),
        ("Local", "sur", "Sobre terraza en $1 Alba"),
        ("Precio", "este", FALLBACK_RESPONSE),
        ("Precio", "norte", "norte 200"),
        ("Precio", "sur", "Sobre $1 Alba o $1 Alba"),
    ]


def test_chat_completions_client(monkeypatch):
    def fake_urlopen(request, timeout):
        content = f"{request.get_header('Authorization')}: {json.loads(request.data)['messages'][0]['content']}"
        return io.BytesIO(
            json.dumps({"choices": [{"message": {"content": content}}]}).encode()
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    client = chat_completions_client(
        "https://assistant.example/chat", "any", lambda: "not-a-key"
    )
    assert client("¿Dónde ceno?") == "Bearer not-a-key: ¿Dónde ceno?"
