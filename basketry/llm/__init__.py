"""Training-data preparation for language models, at corpus scale.

Each module holds one operator on DataFrames of documents, vectors, pages or
conversations; ``queries`` applies them to the tables of a data folder.
"""
