"""Structured Streaming jobs.

Sources are streaming DataFrames (a folder of landing files here; a topic in
deployment), and every job writes through a checkpoint so a stopped query
resumes without losing or repeating output.
"""
