"""Tests that corpus queries expressible in SQL match their reference SQL statements in DuckDB."""

import duckdb
import pytest

from tallyhouse import sqltext
from tallyhouse.llm import queries
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def corpus(data_root, tmp_path_factory):
    """Build a corpus with nulls, a low-quality host and duplicate pages; return its directory and DuckDB connection."""
    replacements_by_table = {
        "documents": """if(doc_id % 41 = 0, NULL, if(source = 'src3' AND doc_id % 7 > 0, 'junk', text)) AS text,
                        nullif(source, 'src5') AS source""",
        "embeddings": "if(vec_id % 75 = 0, NULL, embedding) AS embedding",
        "pages": "if(page_id % 31 = 0, NULL, min(html) OVER (PARTITION BY page_id // 3)) AS html",
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    connection = duckdb.connect()
    for name, replacements in replacements_by_table.items():
        connection.sql(
            f"CREATE TABLE {name} AS SELECT * REPLACE ({replacements}) FROM '{data_root}/sf0.01/{name}.parquet'"
        )
        connection.sql(f"COPY {name} TO '{data_dir}/{name}.parquet'")
    return str(data_dir), connection


@pytest.mark.parametrize(
    "query", [queries.host_quality, queries.nearest_vectors, queries.archived_pages]
)
def test_query_matches_reference_sql(spark, corpus, query):
    data_dir, connection = corpus
    assert_same_rows(
        query(spark, data_dir), connection.sql(sqltext.load_statement(query.__name__))
    )
