"""Operators that turn raw text tables into language-model training data.

Each module holds one operator as functions from DataFrames to DataFrames:

* ``line_quality``: a conditional random field over lines scores documents;
* ``warc_archive``: writes and reads sharded WARC archives of web pages;
* ``packing``: cuts documents into power-of-two training sequences;
* ``licenses``: recognises known licence texts by canonical digest;
* ``exact_duplicates``: finds and removes equal texts;
* ``segment_sampling``: draws distinct subword segmentations of a text;
* ``near_duplicates``: exact Jaccard join on word shingles;
* ``text_compression``: scores texts with a byte-context model;
* ``token_files``: counts documents and tokens of flat token files;
* ``vector_search``: nearest neighbours by an inverted multi-index;
* ``centroid_clusters``: exact k-means that spares most distances;
* ``bin_packing``: shards of equal size that keep copies of a text together;
* ``token_alignment``: links between the tokens of two tokenizers.

``queries`` applies each of them to a folder of Parquet tables.
"""
