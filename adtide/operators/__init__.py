"""Dataframe operators: events, metrics, entities, reports, validation and merges."""
