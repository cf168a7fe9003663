"""Incremental jobs: per-document state rebuilt from a stream of pages, and
the latest state of listed lots from a stream of listing pages."""
