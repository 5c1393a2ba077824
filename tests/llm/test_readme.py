"""Test that the examples in the package README run as written."""

import re
from importlib.resources import files

from tests.support.tables import get_sample_dir


def test_readme_examples_run(spark, tmp_path):
    namespace = {
        "spark": spark,
        "tables": get_sample_dir("sf0.001"),
        "output": f"{tmp_path}/shards",
    }
    for example in re.findall(
        r"(?s)```python\n(.*?)```",
        files("feedworks.llm").joinpath("README.md").read_text(),
    ):
        exec(example, namespace)
    assert (
        0 < namespace["sequences"].count() < namespace["docs"].count()
        and namespace["triples"].count()
    )
    output_df = spark.read.parquet(namespace["output"])
    assert output_df.count() == namespace["polite"].count() < namespace["docs"].count()
    assert output_df.select("shard").distinct().count() == 8
