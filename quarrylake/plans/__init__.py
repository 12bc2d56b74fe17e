"""Models and published queries composed from the operators."""
