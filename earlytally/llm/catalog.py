"""Registry of the corpus jobs available through ``python -m earlytally.llm``."""

from earlytally.cli import Program
from earlytally.llm.decontamination import benchmark_leaks
from earlytally.llm.language import language_predictions
from earlytally.llm.packing import packed_pieces
from earlytally.llm.pii import personal_data
from earlytally.llm.search import nearest_vectors
from earlytally.llm.simhash import simhash_groups
from earlytally.llm.substring_dedup import substring_dedup
from earlytally.llm.suffix_dedup import suffix_array_dedup
from earlytally.llm.toxicity import toxicity_scores
from earlytally.llm.warc_derivatives import convert_archive

CORPUS_PROGRAM = Program(
    "earlytally.llm",
    "Preparing a text corpus for training language models.",
    {
        "web archives": (convert_archive,),
        "screening": (
            language_predictions,
            toxicity_scores,
            personal_data,
            benchmark_leaks,
        ),
        "duplicates": (simhash_groups, substring_dedup, suffix_array_dedup),
        "search": (nearest_vectors,),
        "packing": (packed_pieces,),
    },
)
