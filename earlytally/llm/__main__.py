from earlytally.cli import main
from earlytally.llm.catalog import CORPUS_PROGRAM

if __name__ == "__main__":
    main(program=CORPUS_PROGRAM)
