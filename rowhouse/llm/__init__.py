"""Operations that prepare text corpora for language-model training.

Each module holds one operator as ``DataFrame -> DataFrame`` functions; ``queries`` applies
them to stored tables. Nothing else in the library imports this subpackage.
"""
