from shopsignal.cli import main

main()
