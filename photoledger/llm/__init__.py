"""Operations that turn a crawled text collection into training data: URL rules, main-text
extraction, language, licenses, personal data, toxicity, duplicates, benchmark passages, mixing.

Every module works on DataFrames and keeps its own interface; ``queries`` applies each operator to
the tables of a folder.
"""
