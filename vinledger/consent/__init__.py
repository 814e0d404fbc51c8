"""Survey consent updates, history, audit sampling and invitation cooldowns."""
