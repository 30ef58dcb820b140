import os
import re
from pathlib import Path

from foldspar import llm
from tests.llm.texts import make_prose, table


def test_readme_example_runs(spark, tmp_path):
    [example] = re.findall(
        "```python\n(.*?)```",
        Path(llm.__file__).with_name("README.md").read_text(),
        re.DOTALL,
    )
    rows = [
        (doc_id, make_prose(doc_id % 20, 50), "books" if doc_id % 2 else "web")
        for doc_id in range(30)
    ]
    namespace = {
        "docs": table(spark, rows, "doc_id long, text string, source string"),
        "benchmark": table(
            spark, [(1, "a made-up question")], "item_id long, text string"
        ),
        "output_folder": str(tmp_path),
        "tokenizer_file": os.path.join(
            os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
        ),
    }
    exec(example, namespace)
    assert (namespace["store"].n_documents, namespace["first_copies"].count()) == (
        20,
        15,
    )
