"""Tests that the example in the package README runs unmodified."""

import re
from importlib.resources import files


def test_python_example(spark, sample_dir, tmp_path):
    (example,) = re.findall(
        r"```python\n(.*?)```",
        (files("gaugeworks.llm") / "README.md").read_text(),
        re.DOTALL,
    )
    namespace = {"spark": spark, "folder": sample_dir, "store": str(tmp_path)}
    exec(example, namespace)
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert (
        namespace["manifest"].groupBy().sum("row_count").first()[0]
        == written_df.count()
        > 0
    )
    assert written_df.filter(
        "source NOT IN ('src0', 'src1') OR text LIKE '%@%.com%'"
    ).isEmpty()
