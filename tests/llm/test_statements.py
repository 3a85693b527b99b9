"""Tests that the similarity queries match their reference SQL statements in DuckDB."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from flowgravity.llm.queries import embedding_duplicates, similar_documents
from flowgravity.llm.statements import COSINE_COMPONENTS_SQL, JACCARD_COMPONENTS_SQL
from tests.support import rows, read_source_rows


def assert_matches_sql(
    actual_df: DataFrame, statement: str, data_dir: str, table_name: str
) -> None:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(table_name)
        expected = conn.sql(statement)
        assert actual_df.columns == expected.columns
        assert rows(actual_df) == sorted(expected.fetchall())
    assert not actual_df.where("n_links > 0").isEmpty()


def test_similar_documents_match_reference_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        similar_documents(spark, sample_dir),
        JACCARD_COMPONENTS_SQL,
        sample_dir,
        "documents",
    )


def test_embedding_duplicates_match_reference_sql_above_and_below_threshold(
    spark, sample_dir, tmp_path
):
    rng = np.random.default_rng(1)
    vectors = read_source_rows(sample_dir, "embeddings")
    for i, original in enumerate(vectors[:40] * 3, start=1):
        perturbed = np.array(original["embedding"]) * rng.normal(
            1, 0.2, len(original["embedding"])
        )
        vectors.append(original | {"vec_id": -i, "embedding": perturbed.tolist()})
    pq.write_table(pa.Table.from_pylist(vectors), tmp_path / "embeddings.parquet")
    assert_matches_sql(
        embedding_duplicates(spark, str(tmp_path)),
        COSINE_COMPONENTS_SQL,
        str(tmp_path),
        "embeddings",
    )
