"""Readers for the source systems and for each file format in the drop folder."""
