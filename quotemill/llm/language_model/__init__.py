"""An n-gram language model with Katz backoff. See ``katz`` for fitting and document scoring."""
