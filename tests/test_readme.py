"""Test that the README examples run as written."""

import re
from pathlib import Path

from feedworks.plans.defaults import SAMPLE_KEY
from tests.support.contacts import column, write_delivery, make_file_content


def test_readme_examples_run(spark, sample_dir, tmp_path):
    # Two synthetic leads, one with a missing phone number.
    write_delivery(
        tmp_path / "landing", "leads.csv", make_file_content(["0911|an", "|binh"])
    )
    namespace = {"spark": spark, "tables": sample_dir, "key": SAMPLE_KEY}
    namespace |= {"landing": f"{tmp_path}/landing", "location": f"{tmp_path}/sales"}
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    for example in re.findall(r"(?s)```python\n(.*?)```", readme):
        exec(example, namespace)
    assert namespace["table"].find("by_name", "An").count() == 1
    assert column(namespace["warehouse"], "leads", "fullname") == ["An"]
    assert column(namespace["warehouse"], "quarantine", "reason") == ["missing_phone"]
