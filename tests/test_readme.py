import re
from pathlib import Path


def test_operator_example_runs_with_low_prediction_error(spark):
    [example] = re.findall(
        "```python\n(.*?)```",
        (Path(__file__).parents[1] / "README.md").read_text(),
        re.DOTALL,
    )
    sales_df = spark.range(600).selectExpr(
        "id",
        "string(id % 3) AS shop",
        "id div 3 AS day",
        "sin(id) AS price",
        "if(id < 550, -10 * sin(id), NULL) AS units",
    )
    namespace = {"sales": sales_df}
    exec(example, namespace)
    scores = namespace["report"].collect()
    assert len(scores) == 2 * 5
    assert max(row.score for row in scores) < 2
