"""Entry point for ``python -m gondola`` and spark-submit."""

from gondola.cli import main

if __name__ == "__main__":
    main()
