"""Operations that prepare text for language-model training.

Each module holds one operator: a function of DataFrames with its own options,
and a query function of ``(spark, tables_dir)`` that applies it to a whole
table. Nothing else in the library imports this package.
"""
