"""Restartable streaming jobs. Each keeps its checkpoint and its tables in one folder."""
