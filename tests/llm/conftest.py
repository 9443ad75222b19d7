import pytest


@pytest.fixture
def stored(spark, tmp_path):
    """Writes rows as a Parquet table in several files and reads it back."""
    def store(rows, schema, name="table"):
        path = str(tmp_path / name)
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(path)
        return spark.read.parquet(path)
    return store
