import os
import tempfile

import pytest

from feedforge.session import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="feedforge-test-ckpt-")
    s = build_session("local[4]", shuffle_partitions=4, extra={"spark.checkpoint.dir": ckpt})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def landed(spark, tmp_path):
    """Write small landed tables (name -> rows) as Parquet and return their folder."""
    def write(tables: dict) -> str:
        for name, (schema, rows) in tables.items():
            spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return write


LINE_SCHEMA = "shop_id bigint, file string, line_no bigint, line string"
SHOP_SCHEMA = "shop_id bigint, fetched_at timestamp, shop_doc string"


def lines(shop_id, file, texts):
    return [(shop_id, file, i + 1, t) for i, t in enumerate(texts)]
