"""Jobs that prepare text corpora for training language models.

Each module holds one operator over DataFrames; ``jobs`` applies them to whole tables
of a folder. The operators take the names of the columns they read and leave every other
column alone.
"""
