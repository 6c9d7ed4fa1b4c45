"""Reusable distributed operators: generic data checks, exact ranking, quantiles, reductions."""
