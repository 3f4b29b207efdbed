"""``python -m farflung.llm JOB`` runs one of the corpus jobs."""

from farflung.cli import main
from farflung.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
