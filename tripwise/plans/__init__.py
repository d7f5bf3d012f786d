"""Runnable jobs and the staged load / transform / report run."""
