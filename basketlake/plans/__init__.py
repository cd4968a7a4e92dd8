"""Pipelines that orchestrate the jobs to rebuild the lake and retrain the models."""
