"""Whole runs: the flagship top-word pairs plan, staged runs and the job catalogue."""
