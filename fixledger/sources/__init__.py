"""Inputs: landing tables, venue profiles, dictionary files and log scans."""
