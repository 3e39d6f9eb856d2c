"""Inputs and outputs: stored API pages, the API fetcher and the sinks."""
