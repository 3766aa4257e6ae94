"""``python -m roadband.llm RUN DATA_DIR OUTPUT`` runs one query on a data directory and writes the result as Parquet."""

import argparse

from roadband.llm.queries import QUERIES
from roadband.session import build_session
from roadband.workspace import store


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="roadband.llm", description="Prepare text and embeddings for training."
    )
    parser.add_argument("run", choices=QUERIES)
    parser.add_argument("data_dir", help="the folder with the Parquet tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    result = store(QUERIES[args.run](build_session(), args.data_dir), args.output)
    print(f"wrote {result.size} rows to {args.output}")


if __name__ == "__main__":
    main()
