"""Run a corpus plan from the command line: ``python -m foldspar.llm <plan> <data_dir> <output_dir>``."""

from foldspar.cli import main
from foldspar.llm.plans import PLANS

if __name__ == "__main__":
    main(offered={plan.__name__: plan for plan in PLANS})
