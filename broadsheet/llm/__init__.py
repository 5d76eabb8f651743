"""Prepare a text corpus for training language models. The rest of the library does not depend on this package.

| Module | What it does |
| --- | --- |
| `toxicity` | Tags toxic spans with a conditional random field and uses them to score documents |
| `simhash` | Clusters near-duplicates by their SimHash fingerprints |
| `sentence_dedup` | Removes sentence sequences that duplicate earlier ones in the corpus |
| `decontamination` | Finds benchmark passages using a positional inverted index |
| `secret_scan` | Detects credentials and filters out false positives with a random forest |
| `licenses` | Detects license texts and notices by template matching |
| `mixing` | Samples documents to meet token targets by source, language and topic |
| `sharding` | Assigns documents to balanced shards using consistent hashing |
| `neighbours` | Finds approximate nearest neighbours of embeddings with a k-means tree, at a measured recall |
| `warc`, `revisits` | Read web archives and resolve the content of not-modified revisit records |
"""
