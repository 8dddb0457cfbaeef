"""Operators that prepare a text corpus for training a language model.

| Module           | Purpose                                                        |
|------------------|----------------------------------------------------------------|
| `warc`           | Write and read web archives compressed with Zstandard          |
| `url_filter`     | Allow or block pages by host and path                          |
| `language_id`    | Detect each text's language and reject texts that match none   |
| `line_dedup`     | Remove duplicate sequences of lines                            |
| `span_dedup`     | Remove duplicate spans of sentences                            |
| `minhash`        | Fingerprint texts and group them by Jaccard similarity         |
| `simhash`        | Group and drop near-duplicates by 64-bit fingerprint distance  |
| `hamming_search` | Find the exact nearest neighbours of binary codes              |
| `mixing`         | Upsample or downsample documents to match source weights       |
| `bpe`            | Encode texts as token ids and decode them                      |

Ids are integers. `queries` applies each operator to a directory of tables.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Serialise the code with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
