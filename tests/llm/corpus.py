"""Helpers for building small test corpora. All texts are synthetic."""

import random
import string

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = """key row node root cell tile leader result found removed lines window size part origin end number rank
    first before lane serial label turn path s a.b `""".split()


def documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    return make_dataframe(spark, rows, DOCUMENTS_SCHEMA).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    new_columns = [
        name
        for name in (*CONFLICTING_COLUMNS, *extra_columns)
        if name not in df.columns
    ]
    return df.select("*", *(lit("mine").alias(name) for name in new_columns))


def preserves_conflicting_columns(rows: list[dict]) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in collect_dicts(df)}


def run_corpus_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "conversations"):
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return pa.table(connection.sql(query).arrow())


def random_words(
    rng: random.Random, count: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(count)]


def random_text(
    seed: int, count: int = 60, alphabet: str = string.ascii_lowercase
) -> str:
    return " ".join(random_words(random.Random(seed), count, alphabet))


def brute_force_component_ids(ids: list, is_linked) -> list:
    """Return the minimum non-null id in each row's connected component, by comparing all pairs of rows."""
    components = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if components[i] != components[j] and is_linked(i, j):
                source, target = components[i], components[j]
                components = [
                    target if component == source else component
                    for component in components
                ]
    component_id_pairs = [
        (component, row_id)
        for component, row_id in zip(components, ids)
        if row_id is not None
    ]
    min_id_by_component = dict(sorted(component_id_pairs, reverse=True))
    return [min_id_by_component.get(component) for component in components]
