"""Preparing large text collections for language-model training.

Each module holds one operator on plain DataFrames: `html_text` (main text of
web pages), `packing` (fixed-length token sequences), `toxicity`,
`text_quality`, `near_duplicates`, `web_archive` (WARC files and their index),
`site_lines` (boilerplate lines), `contamination` (benchmark passages),
`quality_rules` and `url_lists`. `queries` applies them to a folder of tables.
Nothing outside this subpackage imports it.
"""
