"""Training-data preparation: chat repair, personal data and secret scans,
duplicate removal, search, toxicity, decontamination and source mixing.

Every operator is a function of DataFrames.  The named jobs over a folder of
tables are in :mod:`gridmetry.llm.jobs`.  Nothing else in the library imports
this package.
"""
