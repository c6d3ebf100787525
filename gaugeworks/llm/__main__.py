"""``python -m gaugeworks.llm``: run one of the corpus queries over a folder."""

from gaugeworks.cli import main
from gaugeworks.llm import queries

if __name__ == "__main__":
    main(topics=[queries])
