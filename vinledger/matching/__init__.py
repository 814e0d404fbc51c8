"""Record linkage beyond exact keys: mistyped VINs, duplicate registrations and buyer chains."""
