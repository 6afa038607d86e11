"""An exact Jaccard self-join on word shingles, using token-combination prefix filtering (Wang et al., SIGMOD 2016).

``shingles`` converts texts to token sets, ``frequencies`` computes document frequencies, ``signatures`` generates
each set's index keys, ``verification`` checks candidate pairs within a task, and ``join`` orchestrates these steps.
"""
