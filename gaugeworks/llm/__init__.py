"""Text corpus preparation for language model training.

Each operator is a module of DataFrame transformations; ``queries`` applies them to a corpus folder.
The rest of Gaugeworks does not import this package.
"""
