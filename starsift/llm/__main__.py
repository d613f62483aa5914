"""CLI entry point: ``python -m starsift.llm <job> --data-dir ...`` runs one corpus job."""

from starsift.__main__ import main
from starsift.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
