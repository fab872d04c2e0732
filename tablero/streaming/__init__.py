"""Incremental versions of the report metrics over tables read as streams."""
