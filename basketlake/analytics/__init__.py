"""Exploratory analysis: raw table profiles and shopping behavior reports."""
