"""Preparing text corpora for language-model training.

Each module holds one operation on Spark DataFrames:

* :mod:`~haulwise.llm.mixing` — weigh sources against each other
* :mod:`~haulwise.llm.licenses` — recognise known licence texts
* :mod:`~haulwise.llm.personal_data` — find personal data
* :mod:`~haulwise.llm.boilerplate` — drop lines that a site repeats
* :mod:`~haulwise.llm.contamination` — find benchmark passages in documents
* :mod:`~haulwise.llm.near_duplicates` — group near copies
* :mod:`~haulwise.llm.language` — name the language of a text
* :mod:`~haulwise.llm.quality` — score text quality
* :mod:`~haulwise.llm.chat` — turn event logs into training conversations
* :mod:`~haulwise.llm.neighbours` — nearest vectors
* :mod:`~haulwise.llm.repair` — repair the structure of conversations
* :mod:`~haulwise.llm.manifest` — a Merkle manifest with a proof for every row
* :mod:`~haulwise.llm.fingerprints` — group near copies by SimHash fingerprints

:mod:`~haulwise.llm.jobs` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel inside the task, so the executors need
# numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
