"""Entry point for ``python -m foldspar`` and for ``spark-submit``."""

from foldspar.cli import main

if __name__ == "__main__":
    main()
