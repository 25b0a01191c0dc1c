"""Operators that prepare text for training language models: each takes and returns DataFrames.

* :mod:`.language` - language identification by cross-parsing;
* :mod:`.exact_dedup`, :mod:`.simhash`, :mod:`.substrings` - whole copies, near copies, shared passages;
* :mod:`.pseudonyms` - format-preserving replacement of personal numbers, dates and addresses;
* :mod:`.url_filter` - web address rules and vocabulary;
* :mod:`.byte_pairs`, :mod:`.token_counts` - tokenizing, decoding, counting;
* :mod:`.packing` - training sequences of a fixed length;
* :mod:`.mixture` - sources mixed to target amounts on a schedule;
* :mod:`.periodic` - runs of repeated words;
* :mod:`.conversations` - missing, doubled and misattributed turns;
* :mod:`.topk` - exact inner-product search;
* :mod:`.queries` - each operator applied to the standard tables.
"""
