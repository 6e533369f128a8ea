"""Segments, KPIs, reports, catalog search, baskets, envelopes, segment store and ranking helpers."""
