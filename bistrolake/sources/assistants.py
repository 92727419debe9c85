"""Putting diners' questions to chat assistants from the executors."""

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Takes a prompt and returns the assistant's answer, or raises.
Client = Callable[[str], str]

# A stand-in names no venue, so that a failed call can never count as a mention.
FALLBACK_RESPONSE = "[SIMULADA] El asistente no ha respondido a esta pregunta."

MAX_ATTEMPTS = 3
CONCURRENCY = 8
# Besides server errors and network failures, these HTTP statuses may pass: a timeout and a rate limit.
RETRYABLE_STATUS_CODES = (408, 429)


def chat_completions_client(
    url: str, model: str, api_key: Callable[[], str], timeout: float = 30
) -> Client:
    """A client for a chat-completions endpoint. ``api_key`` runs on the executor, so no task carries the secret."""

    def ask(prompt: str) -> str:
        body = json.dumps(
            {"model": model, "messages": [{"role": "user", "content": prompt}]}
        ).encode()
        headers = {
            "Authorization": f"Bearer {api_key()}",
            "Content-Type": "application/json",
        }
        with urllib.request.urlopen(
            urllib.request.Request(url, body, headers), timeout=timeout
        ) as response:
            return json.load(response)["choices"][0]["message"]["content"]

    return ask


def _is_retryable(error: Exception) -> bool:
    if isinstance(error, urllib.error.HTTPError):
        return error.code in RETRYABLE_STATUS_CODES or error.code >= 500
    return isinstance(error, OSError)


def ask_assistants(
    questions: DataFrame,
    clients: Mapping[str, Client],
    attempts: int = MAX_ATTEMPTS,
    pause: float = 1.5,
    concurrency: int = CONCURRENCY,
) -> DataFrame:
    """Add response_text, simulated, attempts and error to rows that have a ``provider`` and a ``prompt``.

    Failures that may pass are retried after a growing pause. A question that stays unanswered gets a labelled
    stand-in. ``concurrency`` bounds the calls in flight. Write the result before using it, or each use calls again.
    """

    def answer(provider: str, prompt: str) -> tuple[str, bool, int, str | None]:
        if provider not in clients:
            return (
                FALLBACK_RESPONSE,
                True,
                0,
                "no client is configured for this provider",
            )
        for attempt in range(1, attempts + 1):
            try:
                return clients[provider](prompt), False, attempt, None
            except Exception as error:
                if attempt == attempts or not _is_retryable(error):
                    return (
                        FALLBACK_RESPONSE,
                        True,
                        attempt,
                        f"{type(error).__name__}: {error}",
                    )
                time.sleep(pause * attempt)

    added = {
        "response_text": "string",
        "simulated": "boolean",
        "attempts": "integer",
        "error": "string",
    }

    def answer_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.join(
                pd.DataFrame(
                    map(answer, batch["provider"], batch["prompt"]),
                    batch.index,
                    list(added),
                )
            )

    schema = StructType(list(questions.schema))
    for name, data_type in added.items():
        schema.add(name, data_type)
    return questions.repartition(concurrency).mapInPandas(answer_batches, schema)
