"""Shared helpers for iterative fits, which stop on tolerance rather than an iteration count."""

import logging

log = logging.getLogger(__name__)

# Only a safeguard against a fit that never converges.
MAX_ITERATIONS = 10_000


def log_convergence(model_name: str, iterations: int) -> None:
    if iterations < MAX_ITERATIONS:
        log.info("%s converged in %d iterations", model_name, iterations)
    else:
        log.warning("%s has not converged in %d iterations", model_name, iterations)
