"""End-to-end jobs: bronze load, silver load, gold refresh, the lake flow and their chaining."""
