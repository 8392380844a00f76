"""Entry point for ``python -m tarmac.llm`` and ``spark-submit``."""

from tarmac.llm.cli import main

if __name__ == "__main__":
    main()
