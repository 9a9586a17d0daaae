"""Multi-step plans driven by a short loop: frontier traversals, hierarchies, paths, components, program files."""
