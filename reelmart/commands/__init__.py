"""CLI commands that run the jobs against storage paths.

Each public function in these modules is a subcommand of ``python -m reelmart``. A parameter
``some_name`` becomes the option ``--some-name``, and the docstring becomes the help text.
"""
