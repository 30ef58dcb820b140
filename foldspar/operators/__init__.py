"""DataFrame operators. They take a DataFrame as the first argument, so most work with ``DataFrame.transform``."""
