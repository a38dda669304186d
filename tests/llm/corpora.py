"""Small test corpora. All words, texts and addresses are synthetic."""

import random
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotgrid.workspace import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their internal columns.
CONFLICTING_COLUMN_NAMES = (
    "id key node place count rate draw first last passages point site block token rule host path "
    "component_id fingerprint score language weight size of_source leaks Key_ dotted.name"
).split()


def words(seed: int, count: int, alphabet: str = "abcdefghijklmnop") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def prose(seed: int, count: int, alphabet: str = "abcdefghijklmnop") -> str:
    return " ".join(words(seed, count, alphabet))


def make_texts_df(spark, texts) -> DataFrame:
    return create_small_df(spark, "doc_id long, text string", texts).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(f"my {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def keeps_clashing_columns(row: dict) -> bool:
    return all(row[name] == f"my {name}" for name in CONFLICTING_COLUMN_NAMES)


def count_id_text_pairs(docs: list[dict]) -> Counter:
    return Counter((row["doc_id"], row["text"]) for row in docs)


def reference_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels


def run_sql(data_dir: str, statement: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()
