"""DataFrame transformations: report pipeline steps and skew-safe primitives."""
