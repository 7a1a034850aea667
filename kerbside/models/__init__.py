"""The twelve warehouse models, implemented as DataFrame transformations from raw JSON to facts and dimensions."""
