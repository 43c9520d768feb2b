"""Entry point for ``python -m tillstream.llm`` and for ``spark-submit``."""

from tillstream.llm.cli import main

if __name__ == "__main__":
    main()
