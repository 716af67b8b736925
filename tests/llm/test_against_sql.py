import duckdb
import pytest

from seaquilt.llm import queries
from seaquilt.llm.decontamination_sql import BENCHMARK_CONTAMINATION
from seaquilt.llm.line_dedup_sql import LINE_DEDUP
from tests.support import assert_same_rows

REFERENCE_SQL = {
    queries.line_dedup: LINE_DEDUP,
    queries.benchmark_contamination: BENCHMARK_CONTAMINATION,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_sql(spark, data_dir, job):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        assert_same_rows(job(spark, data_dir), connection.sql(REFERENCE_SQL[job]))
