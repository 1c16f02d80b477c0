"""Operations that turn a text corpus into language-model training data.

Each module holds one operator (``DataFrame -> DataFrame``, any extra columns allowed in its input)
and one job of the form ``job(spark, tables_dir)`` that applies it to a whole landed table.
"""
