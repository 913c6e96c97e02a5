"""Entry point for ``python -m riskmill`` and ``spark-submit riskmill/__main__.py``."""

from riskmill.cli import main

if __name__ == "__main__":
    main()
