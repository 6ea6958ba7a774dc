"""DataFrame transformations that turn raw quotes and price bars into model features."""
