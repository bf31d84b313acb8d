"""Helpers for building small test corpora and computing reference results. All generated words are synthetic."""

import random
from collections.abc import Hashable, Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.samples import make_df
from tickloom.llm.tables import TABLE_COLUMNS
from tickloom.sources.dataset import get_table_path

_SYLLABLES = "ba ce di fo gu ha ké li mo nu pa ré si to vü wa xe yo zu ñe".split()


def random_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random insertions, deletions or substitutions."""
    words = list(words)
    for _ in range(num_edits):
        pos, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[pos : pos + num_deleted] = random_words(rng, num_inserted)
    return words


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    *extra_columns: str,
) -> DataFrame:
    """Build a ``doc_id, text`` DataFrame with ``note`` and any ``extra_columns`` set to the literal ``"extra"``."""
    names = ["note", *extra_columns]
    schema = ", ".join(
        ["doc_id long, text string", *(f"`{name}` string" for name in names)]
    )
    return make_df(
        spark, schema, [(*row, *["extra"] * len(names)) for row in rows]
    ).coalesce(3)


def sql(data_dir: str, statement: str) -> pa.Table:
    connection = duckdb.connect()
    for name in TABLE_COLUMNS:
        connection.read_parquet(get_table_path(data_dir, name)).create_view(name)
    return connection.sql(statement).to_arrow_table()


def edit_distance_last_row(
    pattern: Sequence, text: Sequence, anywhere: bool = False
) -> list[int]:
    """Return the last row of the Levenshtein matrix. With ``anywhere``, a match may start at any offset in ``text``."""
    row = [0 if anywhere else pos for pos in range(len(text) + 1)]
    for pattern_symbol in pattern:
        prev_row, row = row, [row[0] + 1]
        for pos, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[pos] + (pattern_symbol != text_symbol),
                    prev_row[pos + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def reference_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
