"""The shop's business rules and analytics as DataFrame transformations. They do not publish any output."""
