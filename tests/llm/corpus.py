"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import make_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Column names that the operators use internally.
CLASHING_COLUMNS = """document row start end length offset position slice stratum total before size rank kind anchor digest
    node leader label share example found _passing_0 _rank""".split()


def documents(rows: Iterable[tuple]) -> DataFrame:
    return make_df(SCHEMA, list(rows))


def with_clashing_columns(docs: DataFrame, *output_columns: str) -> DataFrame:
    """Add string columns whose names collide with the operators' internal columns and with ``output_columns``."""
    return docs.withColumns(
        {name: lit("theirs") for name in (*CLASHING_COLUMNS, *output_columns)}
    )


def assert_clashing_columns_survive(result: DataFrame, *replaced_columns: str) -> None:
    preserved_columns = [
        name for name in CLASHING_COLUMNS if name not in replaced_columns
    ]
    assert len(set(result.columns)) == len(result.columns)
    assert {
        value
        for row in result.select(preserved_columns).distinct().collect()
        for value in row
    } == {"theirs"}


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(
    rng: random.Random, num_words: int, vocab_size: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def random_sentence(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ren tu sha ve on dri"
) -> str:
    """Generate a random sentence in a synthetic language."""
    syllable_list = syllables.split()
    sentence = " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return f"{sentence.capitalize()}."


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out
